"""Reports over the integrated nutrients and flavonoids."""
