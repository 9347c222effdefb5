"""Jobs over landed tables: layer builders, table sinks, model training and backtests."""
