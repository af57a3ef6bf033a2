"""Models fitted to the loaded data: forecasts, scores, segments and recommendations."""
