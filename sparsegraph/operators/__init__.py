"""Relational building blocks: degrees, sparse products, propagation, components, Pregel, sketches."""
