"""Table-level operators: normalisation, correlation, facts, KPIs, serving, quality, analytics."""
