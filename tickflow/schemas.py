"""Declared schemas of the inputs and of the tables the jobs publish."""

QUOTE_RECORDS = (
    "record_seq bigint, shard_key string, arrived_at timestamp, archive_key string, data binary"
)
POLL_RESPONSES = (
    "poll_id bigint, poller string, endpoint string, requested_at timestamp, "
    "status int, elapsed_ms int, body string"
)
TICK_LOG = "log_file string, line_no bigint, line string"
PROJECTION_LOG = (
    "batch_id bigint, published_at timestamp, asset string, as_of timestamp, "
    "horizon int, forecast double, window_n int"
)
KERNEL_GRID = "param_id int, length_scale double, alpha double, noise double"

# Raw archive: one JSON payload per text line.
ARCHIVE_LINES = "value string"

TICKS = "asset string, ts timestamp, rate double, seq bigint"
TICK_TABLE = (
    "asset string, ts timestamp, rate double, seq bigint, date date, month int, day int, hour int"
)

TABLES = {
    "quote_records": QUOTE_RECORDS,
    "poll_responses": POLL_RESPONSES,
    "tick_log": TICK_LOG,
    "projection_log": PROJECTION_LOG,
    "kernel_grid": KERNEL_GRID,
}
