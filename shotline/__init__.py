"""Spark-native analytics for injection-moulding shot data.

One *shot* is one moulding cycle of one machine. The package lands raw shot
pulls and change logs, cleans and types them, reports on products and sensors,
cuts production runs, scores shots with stored detectors and prepares sensor
series, all as DataFrame plans that Spark partitions and optimises.

Layout:

* ``shotline.functions`` -- column expressions (text parsing, time, bands).
* ``shotline.sources``   -- declared-schema readers and idempotent sinks.
* ``shotline.operators`` -- DataFrame -> DataFrame building blocks.
* ``shotline.plans``     -- the named jobs, each ``(spark, tables_dir)``.
* ``shotline.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
