"""Jobs over the raw tables under one root folder.

Each job takes a ``SparkSession`` and the root that holds the raw tables
(``station_history``, ``observations``, ``file_listings``) and returns a
DataFrame; jobs that persist layers, exports or models write them under the
session's work root (see ``gustline.sources.workspace``).
"""
