"""Restartable streaming jobs that read Parquet files from landing folders.

Each job processes the files that arrived since its last run, updates a table in its own folder, and
stops. Rows may arrive days late and an order can be cancelled at any time, so state never expires
and late data is never dropped. Only ``overlap`` uses a watermark, trading that guarantee for
bounded state.
"""
