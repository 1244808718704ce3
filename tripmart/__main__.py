from tripmart.cli import main

main()
