"""The three report layouts, which parse sheet rows into facts and aggregate facts into mart figures."""
