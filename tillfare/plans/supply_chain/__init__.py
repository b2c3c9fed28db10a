"""Supply-chain analytics: profitability, quality and delivery performance of supplier shipments."""
