"""Tables that are incrementally updated from a stream of readings or workbooks.

Readings can arrive or be resent arbitrarily late, so no watermark could safely evict them from a state
store. They are written to a bucketed log instead, and each live table aggregates the entries it has not yet
processed. Each table commits its log offset together with its rows, so replaying a batch after a restart is idempotent.
"""
