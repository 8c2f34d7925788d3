"""The four fraud rules, the reports built from them, and downstream alert analysis."""
