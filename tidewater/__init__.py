"""tidewater: sensor-network and message-bus analytics as Spark DataFrame jobs.

The package is a set of plain ``DataFrame -> DataFrame`` functions that
compose with ``df.transform``:

* ``sources``   - declared-schema readers for the raw tables, text and message
  sources, synthetic generators, and the file, callback and topic sinks.
* ``functions`` - column expressions: strict parsing, binary codecs, text
  rendering, tokenizing and UTC time text.
* ``operators`` - the relational and ordered operators: projections and
  routing, sliding-window top-N, tumbling and count windows, running
  (per-key, arrival-ordered) scans, partial-sum merging and deduplication.
* ``streaming`` - Structured Streaming forms of the stateful operators.
* ``plans``     - end-to-end jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
