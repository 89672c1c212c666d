"""The named jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the stored tables,
and returns a DataFrame.

* :mod:`paystream.plans.messages` - batch jobs over the stored message stream.
* :mod:`paystream.plans.landing`  - batch jobs over the CSV landing lines.
* :mod:`paystream.plans.tables`   - jobs over the enriched transactions table.
* :mod:`paystream.plans.streams`  - stream jobs run as bounded replays of the stored stream.
"""
