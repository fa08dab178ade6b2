"""Jobs over the conformed model: conform, places, de-duplication, quality, views, reports,
lookups, uploads, accounts and the whole-base build."""
