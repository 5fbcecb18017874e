FROM ${fresh_inventory}
