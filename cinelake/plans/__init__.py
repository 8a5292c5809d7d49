"""Jobs over a folder of source tables.

Each job is a function ``(spark, root, ...) -> DataFrame`` where ``root`` is the folder
holding ``<table>.parquet`` for every source.  Jobs that must persist results take an
``out_dir``; without one they write under the session's shared checkpoint folder.
"""
