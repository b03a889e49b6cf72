"""Lapse experience analysis: the observed rates used to set assumptions."""
