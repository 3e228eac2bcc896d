"""Job entry points: functions taking `(spark, data_dir)` that wire input tables to the library.

Additional parameters are keyword-only and are exposed as command-line options:

- `lake_root` is the lake to use. If omitted, jobs that write create a new scratch lake, and
  reports read the `readings` table instead of a lake's silver or bronze layer.
- `strict` fails on the first rejected row, and `rejects_to` is a directory for all rejected rows.
- `live` calls the weather service instead of replaying recorded responses. `concurrency`,
  `calls_per_minute` and `retries` limit the calls in both modes.

For deterministic jobs, the adjacent `<NAME>_SQL` constant is a brute-force DuckDB reference query
that the tests compare the job's output against.
"""
