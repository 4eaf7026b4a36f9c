"""Models trained on the shop's orders and order lines. Each takes a cutoff and trains only on data before it."""
