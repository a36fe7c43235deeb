-- uses: claims_current
SELECT item_key, service_provider, service_address_3, service_address_2 FROM claims_current
