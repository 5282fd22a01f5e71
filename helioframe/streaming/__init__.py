"""Update stored tables as readings arrive, using Structured Streaming or incremental batches.

Readings can arrive weeks late and must not be dropped, so no job uses a watermark. Every job can be stopped at
any point and resumed from its checkpoint directory, because replaying a batch is idempotent.
"""
