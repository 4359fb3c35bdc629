"""Models trained on trips, weather and ride events.

Spark aggregates the input into sums, counts or histograms whose size is independent of the row
count. Only these statistics are collected, and predictions use column expressions and joins.
"""
