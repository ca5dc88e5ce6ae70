"""Risk audits: the three daily rules, plus detailed analyses of limits, authentication and payment parties.

Audits deduplicate their input, so a row delivered more than once is counted only once.
"""
