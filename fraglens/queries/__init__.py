"""Ready-made analyses of a study folder.

Every public function here takes a session and `tables`, a folder with one `<name>.parquet` per table, and
returns a DataFrame. Those that publish files do so in a new folder under the session's shared folder; call the
job in `fraglens.plans` or `fraglens.streaming` to choose the place yourself.
"""
