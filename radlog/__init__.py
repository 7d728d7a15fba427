"""Spark jobs for the operational data of a medical-imaging AI service.

The package turns DICOM receiver logs, AI worker logs, JSON study trees, a
study-to-accession key export, the image archive listing and the AI results
listing into DataFrames, and answers questions such as how long studies took to
arrive, how long AI processing and the result push took, which series are in
the archive, and which result statistics have been produced.

Layout:

* ``sources``   -- readers for the raw tables and sinks for reports.
* ``functions`` -- column expressions (log line tokens, times, CSV fields,
  JSON tag values) and the DICOM header decoder.
* ``operators`` -- DataFrame-to-DataFrame transformations, one module per
  kind of input.
* ``plans``     -- jobs that read the tables from a folder and return a
  report, the entry points a user calls.
* ``streaming`` -- Structured Streaming versions of the receiver and AI jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
