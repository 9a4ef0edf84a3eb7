"""marquee: Spark-native curation of messy film sources into analytical tables.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform``, plus the film-catalogue job built from them:

- ``marquee.sources``   readers for JSON record arrays and headed CSV exports
- ``marquee.functions`` column expressions: variant cells, money, dates, durations, casts
- ``marquee.operators`` table operators: key presence, synonym merge, dedup, joins,
                        pivots, profiles and data-quality checks
- ``marquee.sinks``     table writers (replace, create, append, truncate-and-load, batched load)
- ``marquee.streaming`` restartable file-stream load and streaming rating counts
- ``marquee.plans``     the film job: clean records, type the catalogue, build ``movies``,
                        count ratings, and the reports around each stage

- ``marquee.llm``       operators that prepare text and vectors for model training (optional)

The film job runs as built-in Spark expressions, without Python UDFs.
"""

__version__ = "0.1.0"
