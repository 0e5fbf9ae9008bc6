"""quarry: text, access-log and table-sync data jobs on Spark DataFrames.

Three families of work live here:

* corpus jobs: read folders (or tables) of text files, cut them into lines and
  space-separated tokens, and count, index and profile the words;
* access-log jobs: structure raw log lines with a five-field pattern, ingest
  them in batch or as a stream, and report traffic, latency and quality;
* sync jobs: poll a keyed SQL table, merge a console line feed, export JSON
  Lines and keep a keyed document table up to date.

Everything is expressed with DataFrame operations so Catalyst plans it and
executors run it; Python only builds plans, except for a few Arrow-batched
helpers (gunzip, sketches) that run inside tasks.
"""

__version__ = "0.1.0"
