"""Readers and validators for the inputs of a segmentation."""
