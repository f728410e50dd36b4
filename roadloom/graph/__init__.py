"""Structural analysis of road graphs: connected components, spanning forests, bridges, dead ends and partitions."""
