SELECT booking_id, services, service_charges, total_charges FROM charged_stays WHERE services > 0
