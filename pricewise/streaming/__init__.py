"""Incremental maintenance of the warehouse from a stream of deliveries."""
