"""Drift metrics and drift detection between two samples.

``exact`` and ``shared_baseline`` produce a table of metrics, which ``detectors`` turns into drift flags and votes.
The other modules provide cheaper, more specific checks.
"""
