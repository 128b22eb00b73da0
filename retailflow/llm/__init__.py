"""Preparation of training text: filtering, cleaning, counting and mixing documents at scale."""
