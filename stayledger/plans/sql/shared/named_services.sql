SELECT *, lower(trim(description, ' ')) AS service_name FROM services
