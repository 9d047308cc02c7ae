"""Live tables maintained with Structured Streaming.

Vendors restate data and deliver it weeks late, so no job uses a watermark and late data is never dropped. Results
are independent of arrival order, and replaying a micro-batch after a restart is idempotent.
"""
