"""Pairwise matching jobs: frequent collaborators, and similar or duplicate titles and people."""
