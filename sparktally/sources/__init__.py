"""Reading tables and text, writing text folders, quarantines and tree copies."""
