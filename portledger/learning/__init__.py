"""Models trained on declarations: inspection targeting, segmentation, forecasting and valuation benchmarks."""
