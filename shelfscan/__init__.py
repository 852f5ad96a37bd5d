"""shelfscan: captured grocery listing pages to a clean product price table, on Spark.

The package turns stored, rendered listing pages of a price-comparison site (or
card texts already exported from them, or offers fed straight to the loader)
into a product table of exact price ranges. Every step is a DataFrame
transformation that Spark plans and distributes:

* ``sources``   declared-schema readers for the captured tables and HTML folders
* ``functions`` column expressions: price tokens, Argentine number parsing,
                card status, and the one Python helper that reads HTML markup
* ``operators`` DataFrame -> DataFrame steps: category selection, page numbering,
                pagination cut-offs, stop rules, name constraints, ids, reports
* ``sinks``     the product table (atomic snapshots, append) and a JDBC writer
* ``plans``     whole jobs: extract, refresh, append, feed loading
* ``streaming`` the same jobs fed by Structured Streaming
"""

__version__ = "0.1.0"
