"""DataFrame -> DataFrame operators: cleaning, selection, metrics, overlays and analyses."""
