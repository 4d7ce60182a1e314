"""Reports over the envelope and recipient tables, implemented as DataFrame transformations."""
