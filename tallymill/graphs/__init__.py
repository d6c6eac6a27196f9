"""Algorithms for undirected graphs stored as edge lists."""
