"""Bounded-size sketches for queries whose exact answer would shuffle the entire fact table."""
