"""Structured Streaming jobs: continuous loading of exports, cell edits and sheet rows.

Every stream writes through ``foreachBatch`` into folders named ``batch=<id>``, overwriting
the folder of its own batch id.  Spark re-runs an unfinished batch with the same id and the
same input after a restart, so a rerun replaces exactly what the interrupted run wrote and no
row is lost or doubled.  Progress is kept in the stream's checkpoint folder.
"""
