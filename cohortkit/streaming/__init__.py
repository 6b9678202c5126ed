"""Streaming jobs that incrementally update stored results as claims and fills arrive.

Claims can arrive years late and must still be counted, so no job sets a watermark or drops late
data. Aggregation keeps the state small instead: it grows with the number of patients and their
distinct event dates.
"""
