"""DataFrame operators: spatial joins, zonal means, gap filling, features, statistics."""
