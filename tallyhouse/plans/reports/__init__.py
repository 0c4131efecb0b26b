"""Read-only analytics on profit, prices, order books, flows and clients."""
