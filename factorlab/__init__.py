"""factorlab: latent-factor models of sparse pair data, and their evaluation, as Spark jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (tables and
landed-file readers), ``operators`` (DataFrame operators), ``sinks`` (text
and CSV writers), ``plans`` (jobs over a dataset folder) and ``streaming``
(Structured Streaming jobs). ``python -m factorlab`` runs one job.
"""
