"""DataFrame transformations, independent of storage paths. Scalar results are returned as single-row DataFrames."""
