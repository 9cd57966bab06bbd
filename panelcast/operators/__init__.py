"""DataFrame operators over long-format tables of ``(group_id, measured_at, value)``.

Raw rows are only ever aggregated, with partial aggregation before each shuffle, so skewed groups
are safe. Windows partitioned by group run only on the panel, which has at most one row per group
and hour: partition size is bounded by the time range, not by the number of meters or readings.
"""
