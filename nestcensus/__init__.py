"""nestcensus: bird-breeding records to a published biodiversity archive, on Spark.

Brood, nest-box, site and taxonomy tables go in; annual breeding pairs per site and
species, the linked Event and Occurrence tables of a Darwin Core Archive, their
descriptor, side tables, coverage metadata and quality reports come out. Every
operator is a plain DataFrame transformation, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
