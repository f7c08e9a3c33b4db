"""Data-quality rules, audits and root-cause analysis."""
