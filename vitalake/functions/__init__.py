"""Column functions: cleaning helpers and clinical rules with declarative thresholds.

The rules are reporting conventions, not validated clinical guidance. Several of them understate risk; each
module documents these cases, and the ``understated_risk_audit`` job lists the affected customers.
"""
