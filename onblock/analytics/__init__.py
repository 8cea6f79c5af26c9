"""Flight punctuality analytics.

Most functions take `facts`: reports with carrier and airport codes. Build them with
`operators.cleaning.to_facts`, or load them with `plans.gold.read_facts` to avoid cleaning again.
"""
