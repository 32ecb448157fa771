"""Batch inference over prompt tables with a caller-supplied model backend."""
