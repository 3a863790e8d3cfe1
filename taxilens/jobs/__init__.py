"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``zones``, ``zone_trips``, ``geo_trips``, ``geo_trip_text``
and ``geo_trip_lines`` as ``<name>.parquet``.  Jobs that persist something
put it under the session's shared folder (see :mod:`taxilens.session`),
keyed by the input folder, unless given explicit locations.
"""
