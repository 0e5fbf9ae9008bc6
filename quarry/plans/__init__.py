"""Named queries over a folder of project tables.

Each function takes a SparkSession and the folder holding ``<table>.parquet``
files and returns a lazy DataFrame; nothing is collected.  The corpus queries
read ``text_files``, the access-log queries ``log_lines`` and the sync queries
``record_polls``, ``console_lines`` and ``index_docs``.
"""
