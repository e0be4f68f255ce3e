"""DataFrame-to-DataFrame operators: positions, prices, holdings, returns, factors, regression."""
