"""aerofeed: turn live flight-position feeds into typed, searchable documents with Spark.

The package is organised the way a Spark job is written:

* ``sources``   - readers for landed feed snapshots, topic messages and the document index
* ``functions`` - column expressions (strict JSON checks, code normalisation, geodesy, time)
* ``operators`` - DataFrame -> DataFrame building blocks (unnest, validate, project, number rows,
                  aggregate, sessionize, graph and model jobs)
* ``sinks``     - topic publishing, index writing (bulk lines or tables), quarantine
* ``streaming`` - Structured Streaming jobs built from the same operators
* ``plans``     - ready-made jobs over a data folder, one function per job
"""

__version__ = "0.1.0"
