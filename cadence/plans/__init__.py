"""Runnable jobs: each takes ``(spark, data_dir)``, reads the catalog tables stored
under ``data_dir`` and returns its result as a DataFrame.  Jobs that publish a
report or a table write it under the session's shared work folder (see
:mod:`cadence.session`) and return what they wrote, read back.
"""
