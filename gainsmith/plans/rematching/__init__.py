"""Match diagnostics and alternatives to fallback dates."""
