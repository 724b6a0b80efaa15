"""DataFrame-to-DataFrame transformations.

Operators never read the system clock or publish output. Some trigger Spark jobs eagerly, to detect hot keys or to
materialize an intermediate result that is reused.
"""
