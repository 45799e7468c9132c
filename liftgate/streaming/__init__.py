"""Structured Streaming jobs that update tables as new files arrive.

Outcomes and corrections arrive days late, and dropping them would bias a lift, so no job uses a
watermark. State is instead kept small by design: the state store holds only per-experiment
aggregates, and data that grows with the number of users or events is persisted in tables.
"""
