"""Permission reporting for SharePoint site collections and their webs, lists, folders and items."""
