"""Streaming jobs over folders of arriving files.

* ``music_refresh`` -- plays, users and time tables,
* ``play_counts`` -- running play counts of songs,
* ``listening_days`` -- a dashboard of listening days,
* ``song_backfill`` -- songs of stored plays, as the catalogue arrives,
* ``arrivals_append`` -- arrival facts.

The file source's checkpoint records which files were processed, so a restart
neither loses nor repeats a file, and every batch is merged so that a batch
replayed after a failure leaves the tables as they were.
"""
