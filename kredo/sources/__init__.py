"""Readers and writers: the shipment report, stored ratings, drop files, text export."""
